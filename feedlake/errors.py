"""Custom exceptions raised by the pipeline."""


class FeedlakeError(Exception):
    """Base class for all feedlake exceptions."""


class UnknownStreamError(FeedlakeError):
    """A source or tag is not configured."""


class DataQualityError(FeedlakeError):
    """Data failed the quality checks for its layer."""


class MissingInputError(FeedlakeError):
    """The upstream layer has no data for the requested hour or day."""

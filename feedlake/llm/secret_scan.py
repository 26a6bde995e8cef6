"""Detect credentials in text using only built-in Spark functions.

Regexes match secrets with known formats. Every other long token is scored by two first-order
character Markov models, one for random strings and one for ordinary identifiers, and is reported if
the log-likelihood ratio favours the random model. Scanning is a single projection with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.expressions import let, prefix_scan, text_or_empty, with_text

# Finding kinds, in the order used to break ties between spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# A value assigned to a credential keyword, a cloud access key, and a long hexadecimal string.
_ASSIGNMENT_PREFIX = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_ASSIGNMENT = _ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)"
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_HEXADECIMAL = r"[0-9a-f]{24,}"

# The alphabet of the Markov models, and the candidate tokens they score.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN = r"[A-Za-z0-9+/_-]{16,}"

# State 0 is the start of a string; any character outside the alphabet resets to it.
_NUM_STATES = len(_ALPHABET) + 1

MIN_EVIDENCE_BITS = 16.0


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each character transition, random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits; positive means more likely random."""
        table = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        )
        ratios = table.cast("array<double>")
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, idx: acc + ratios[idx]
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit the model from the transition counts of `sample`, grouped by the boolean `is_random`.

    Rows with a null are skipped. If either class is missing, the model scores every token as 0.
    """
    steps = samples.select(
        "is_random", F.explode(_transitions(F.col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, step, count in (
        steps.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][step] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * _NUM_STATES**2)

    def to_log_probs(step_counts: Counter) -> list[float]:
        log_probs = []
        for offset in range(0, _NUM_STATES**2, _NUM_STATES):
            row = [
                step_counts[step] + smoothing
                for step in range(offset, offset + _NUM_STATES)
            ]
            total = sum(row)
            log_probs += [math.log2(count / total) for count in row]
        return log_probs

    pairs = zip(to_log_probs(counts[True]), to_log_probs(counts[False]), strict=True)
    return RandomnessModel(tuple(random - ordinary for random, ordinary in pairs))


def generate_labelled_samples(
    documents: DataFrame, max_phrases: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples for a corpus that has no hand-labelled ones.

    Up to `max_phrases` three-word phrases are sampled by hash, at most one per line of a document.
    Each is formatted in common identifier styles, so the ordinary model learns the corpus's
    languages. Its digest, in common key encodings, provides the random samples.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(documents.count(), 1)))
    phrase_regex = F.lit(
        r"(?<!\S)([A-Za-z][a-z]{0,30} [a-z]{1,30} [a-z]{1,30})(?!\S).*"
    )
    phrases = (
        documents.where(bucket < max_phrases)
        .select(
            F.explode(F.regexp_extract_all("text", phrase_regex, 1)).alias("phrase")
        )
        .distinct()
        .orderBy(F.xxhash64("phrase"), "phrase")
        .limit(max_phrases)
    )
    base64 = "left(base64(unhex(sha2(phrase, 256))), 40)"
    ordinary = (
        "replace(phrase, ' ', '')",
        "upper(replace(phrase, ' ', ''))",
        "replace(initcap(phrase), ' ', '')",
        "replace(phrase, ' ', '_')",
        "upper(replace(phrase, ' ', '_'))",
        "replace(phrase, ' ', '/')",
        "concat(replace(phrase, ' ', '-'), '-', crc32(phrase))",
    )
    random = (
        "sha1(phrase)",
        base64,
        f"translate({base64}, '+/', '-_')",
        f"upper(translate({base64}, '+/', ''))",
        f"lower(translate({base64}, '+/', ''))",
    )
    rows = [f"{expr}, false" for expr in ordinary] + [
        f"{expr}, true" for expr in random
    ]
    return phrases.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (sample, is_random)"
    )


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_evidence: float = MIN_EVIDENCE_BITS,
    whole_matches: bool = False,
) -> Column:
    """Return a text's findings as `kind`, `start` and exclusive `end`, in 0-based code points.

    Spans are sorted by start, then kind. An assignment's span covers its value, or starts at the
    credential keyword if `whole_matches` is set. Spans from different patterns may overlap; a
    random token is dropped if one of them contains it.
    """

    def get_assignment_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, _ASSIGNMENT, 1))
        return F.when(
            length >= _MIN_ASSIGNED_LENGTH, F.length(match) if whole_matches else length
        )

    def get_random_token_length(match: Column) -> Column:
        return F.when(model.evidence(match) >= min_evidence, F.length(match))

    def drop_contained_tokens(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                is_pattern = span["kind"] < len(PATTERN_KINDS)
                return is_pattern | (
                    span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                )

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans["end"], F.greatest), filter_spans)

    def decode_kind(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    candidates = F.concat(
        _find_match_spans(text, "assign", _ASSIGNMENT, get_assignment_length),
        _find_match_spans(text, "access", _ACCESS_KEY, F.length),
        _find_match_spans(text, "hex", _HEXADECIMAL, F.length),
        _find_match_spans(text, "random", _TOKEN, get_random_token_length),
    )
    return F.transform(
        let(F.sort_array(candidates), drop_contained_tokens), decode_kind
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_evidence: float = MIN_EVIDENCE_BITS,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `doc_id` and `spans` (see `secret_spans`) per row, including null and duplicate ids.

    A null or empty text has no spans. Other columns are ignored.
    """
    spans = secret_spans(text_or_empty(), model, min_evidence, whole_matches)
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets with `mask`, merging overlaps. All rows, columns and nulls are preserved."""
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            return F.when(start <= end, F.substring(text, start + 1, end - start))

        gap_starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        gap_ends = F.array_append(spans["start"], F.length(text))
        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    return with_text(
        documents, F.when(text.isNotNull(), let(secret_spans(text, model), mask_spans))
    )


def _transitions(token: Column) -> Column:
    """Return a token's state transitions, each encoded as `previous * _NUM_STATES + current`."""

    def encode(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    characters = F.array_remove(F.split(token, ""), "")
    return let(
        F.transform(characters, lambda char: F.instr(F.lit(_ALPHABET), char)), encode
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return spans over the last `secret_length` characters of each match, skipping null lengths.

    Spark returns regex matches without their offsets, so these are derived from the lengths of the
    matches and the gaps between them. Gaps are only extracted from texts that contain a secret.
    """

    def build_span(end: Column, length: Column) -> Column:
        kind_index = F.lit(KINDS.index(kind))
        return F.struct(
            (end - length).alias("start"), kind_index.alias("kind"), end.alias("end")
        )

    def locate_matches(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            prefix_scan(strides, lambda a, b: a + b), lengths, build_span
        )
        secrets = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(F.array_max(lengths).isNotNull(), secrets).otherwise(F.array())

    def matches_to_spans(matches: Column) -> Column:
        lengths = F.transform(matches, lambda match: secret_length(match))
        return let(
            lengths, lambda bound_lengths: locate_matches(matches, bound_lengths)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), matches_to_spans)

"""Entry point for `python -m feedlake`."""

from feedlake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m review_trust` and `spark-submit`."""

from review_trust.cli import main

if __name__ == "__main__":
    main()

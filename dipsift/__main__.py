"""Entry point for `python -m dipsift` and `spark-submit`."""

from dipsift.cli import main

if __name__ == "__main__":
    main()

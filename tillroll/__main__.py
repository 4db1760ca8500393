"""Entry point for `python -m tillroll` and `spark-submit`."""

from tillroll.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m bursar` and `spark-submit`."""

from bursar.cli import main

if __name__ == "__main__":
    main()

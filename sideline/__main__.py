"""Entry point for running jobs with ``python -m sideline`` or ``spark-submit``."""

from sideline.cli import main

if __name__ == "__main__":
    main()

"""The entry point for ``python -m dealwake`` and ``spark-submit``."""

from dealwake.cli import main

if __name__ == "__main__":
    main()

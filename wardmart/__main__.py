"""Entry point for ``python -m wardmart`` and ``spark-submit``."""

from wardmart.cli import main

if __name__ == "__main__":
    main()

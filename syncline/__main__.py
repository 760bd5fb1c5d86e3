"""Entry point for ``python -m syncline`` and for ``spark-submit``."""

from syncline.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m kitline`` and for ``spark-submit``."""

from kitline.cli import main

if __name__ == "__main__":
    main()

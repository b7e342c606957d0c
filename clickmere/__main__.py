"""Entry point for ``python -m clickmere`` and ``spark-submit clickmere/__main__.py``."""

from clickmere.cli import main

if __name__ == "__main__":
    main()

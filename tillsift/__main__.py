"""Entry point for ``python -m tillsift`` and ``spark-submit``."""

from tillsift.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m featurekit`` and for ``spark-submit``."""

from featurekit.cli import main

if __name__ == "__main__":
    main()

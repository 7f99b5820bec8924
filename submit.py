"""Entry point for ``spark-submit``. It takes the same arguments as ``python -m faultline``."""

from faultline.cli import main

if __name__ == "__main__":
    main()

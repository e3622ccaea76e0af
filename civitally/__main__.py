"""Entry point for ``python -m civitally``."""

from civitally.cli import main

if __name__ == "__main__":
    main()

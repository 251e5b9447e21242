"""Entry point for ``python -m pulcro``."""

from pulcro.cli import main

if __name__ == "__main__":
    main()

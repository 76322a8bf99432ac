"""Entry point for ``python -m venuedex`` and ``spark-submit``."""

from venuedex.cli import main

if __name__ == "__main__":
    main()

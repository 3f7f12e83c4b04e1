"""Entry point for ``python -m meshwatch``. See ``meshwatch.cli``."""

from meshwatch.cli import main

main()

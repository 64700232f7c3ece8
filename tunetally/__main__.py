"""CLI entry point: python -m tunetally DATASET COMMAND [COMMAND ...]"""

from tunetally.cli import main

main()

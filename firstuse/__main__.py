"""Job entry point: run ``python -m firstuse --help``, or pass this file to spark-submit."""

from firstuse.cli import main

main()

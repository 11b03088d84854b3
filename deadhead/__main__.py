"""Entry point for ``python -m deadhead`` and ``spark-submit``."""

from deadhead.cli import main

if __name__ == "__main__":
    main()

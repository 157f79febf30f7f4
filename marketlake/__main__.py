"""``python -m marketlake``: run one job (see ``marketlake.cli``)."""

from marketlake.cli import main

if __name__ == "__main__":
    main()

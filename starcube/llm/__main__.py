"""Prepare a text corpus: run one operator on Parquet input and write its result as Parquet."""

from starcube.llm.cli import main

if __name__ == "__main__":
    main()

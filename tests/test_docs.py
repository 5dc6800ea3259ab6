"""Tests that the documentation lists every CLI command and query."""

from pathlib import Path

from celltide.cli.commands import COMMANDS
from celltide.queries.catalogue import QUERIES

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []


def test_query_docs_match_docstrings():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []

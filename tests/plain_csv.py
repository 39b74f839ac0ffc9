"""A character-by-character reference CSV parser for validating the Spark readers."""

from __future__ import annotations

from trendstar.schemas import SNAPSHOT_COLUMNS


def parse_csv(text: str, *, skip_blanks: bool = False) -> list[list[str | None]]:
    """Parse the header and all records, skipping blank lines. Unquoted empty fields become None."""
    records, fields, field, in_quotes = [], [], None, False
    text += "\n"
    position = 0
    while position < len(text):
        char = text[position]
        next_char = text[position + 1 : position + 2]
        position += 1
        if in_quotes and char == next_char == '"':
            field += '"'
            position += 1
        elif char == '"' and (in_quotes or field is None):
            field, in_quotes = field or "", not in_quotes
        elif in_quotes:
            field += char
        elif char in ",\n":
            fields, field = [*fields, field], None
            if char == "\n":
                records, fields = [*records, fields], []
        elif skip_blanks and not field and char in " \t":
            continue
        elif char + next_char != "\r\n":
            field = (field or "") + char
    return [record for record in records if record != [None]]


def parse_snapshot_records(files: dict[str, str]) -> list[tuple]:
    """Return the path, region and twelve column values of each record in the source CSV files."""
    n_columns = len(SNAPSHOT_COLUMNS)
    return [
        (
            path,
            path.split("/")[0],
            *(cell or None for cell in (record + [None] * n_columns)[:n_columns]),
        )
        for path, content in files.items()
        if path.endswith(".csv")
        for record in parse_csv(content, skip_blanks=True)[1:]
    ]

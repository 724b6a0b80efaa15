"""Sanitize folder and column names that come from registries and catalogs."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

# Reserved columns added during publishing: the partition version and the index of the table a row belongs to.
VERSION = "_version"
TABLE_NUMBER = "_table_number"


def sanitize_folder_name(table_name: str) -> str:
    """Return a folder name that prevents path traversal and is not treated as hidden. Safe names are unchanged."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]{0,127}", table_name):
        return table_name
    return f"table-{hashlib.sha256(table_name.encode()).hexdigest()[:16]}"


def make_unique_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Sanitize column names, avoiding case-insensitive collisions with each other and with `reserved_names`."""
    used_names = {name.lower() for name in (*reserved_names, VERSION, TABLE_NUMBER)}
    columns = []
    for name in names:
        column = re.sub(r"[^A-Za-z0-9_]", "_", name) or "_"
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns.append(column)
    return columns

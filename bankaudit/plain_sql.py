"""Reference implementations of each query in plain DuckDB SQL, written for clarity rather than scale.

The files are in the `sql` directory of each query's package, and the tests compare the Spark jobs against them.
`{{name}}` includes the contents of another file. Files whose name starts with `_` are include-only fragments.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_plain_sql_queries() -> dict[str, str]:
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: expand_includes(match[1]), templates[name]
        )

    return {
        name: expand_includes(name)
        for name in sorted(templates)
        if not name.startswith("_")
    }

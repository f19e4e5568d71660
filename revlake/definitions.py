"""Reference SQL definitions of the library's results, in the DuckDB dialect.

Each definition lives in an `sql` folder next to the code it describes and is written for clarity rather than scale.
Tests compare the Spark jobs against them. A definition can reference another by its file name, without the extension.
"""

import re
from pathlib import Path

_SELECTED_FROM = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Definitions:
    """Registry of SQL definitions loaded from the library and any extra folders."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for folder in folders
            for file in folder.rglob("sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        """Return the definition as one statement over the raw extracts, with its dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._in_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _in_order(self, name: str) -> list[str]:
        dependencies = [
            table
            for table in _SELECTED_FROM.findall(self._texts[name])
            if table in self and table != name
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for table in dependencies
                        for cte_name in self._in_order(table)
                    ),
                    name,
                ]
            )
        )

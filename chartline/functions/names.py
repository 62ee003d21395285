"""File names in the landing area and title normalisation."""

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's Python helpers to executors by value, so Python workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Landed snapshot files are picked by this pattern on their file name.
DEFAULT_SNAPSHOT_GLOB = "chart_*.json"


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``, ``{a,b}``) to a Java regex."""
    out = []
    i = 0
    depth = 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def matches_glob(path: Column, glob: str = DEFAULT_SNAPSHOT_GLOB) -> Column:
    """Whether the file name of ``path`` matches ``glob`` (case-sensitive)."""
    return F.coalesce(file_name(path).rlike(glob_to_regex(glob)), F.lit(False))


def snapshot_date_from_name(path: Column) -> Column:
    """The ``YYYY-MM-DD`` directly before ``.json`` or ``_1.json`` at the end of the name."""
    text = F.regexp_extract(file_name(path), r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:_1)?\.json$", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def snapshot_file_name(market: Column, snapshot_date: Column, prefix: str = "chart_") -> Column:
    """``<prefix><market lower-case or global>_<YYYY-MM-DD>.json``, dated per row."""
    return F.concat(
        F.lit(prefix),
        F.coalesce(F.lower(market), F.lit("global")),
        F.lit("_"),
        F.date_format(snapshot_date, "yyyy-MM-dd"),
        F.lit(".json"),
    )


_SPACE_RUN = re.compile(r"\s+")


def _normalize_one(text):
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).lower()
    return _SPACE_RUN.sub(" ", folded).strip()


@F.pandas_udf(StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """NFKC, Unicode lower case, white-space runs to one space, trimmed."""
    return titles.map(_normalize_one)

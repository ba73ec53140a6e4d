"""Source option validation. Spark ignores unknown options, so a typo can silently disable a limit."""

from __future__ import annotations

import difflib
from collections.abc import Collection, Mapping

FILE_OPTIONS = (
    "maxFilesPerTrigger",
    "maxBytesPerTrigger",
    "maxFileAge",
    "maxCachedFiles",
    "latestFirst",
    "fileNameOnly",
    "pathGlobFilter",
    "recursiveFileLookup",
)
CSV_OPTIONS = (
    *FILE_OPTIONS,
    "sep",
    "quote",
    "escape",
    "comment",
    "encoding",
    "lineSep",
    "multiLine",
    "nullValue",
    "maxColumns",
)
KAFKA_OPTIONS = (
    "startingOffsets",
    "startingTimestamp",
    "minOffsetsPerTrigger",
    "maxTriggerDelay",
    "minPartitions",
    "maxRecordsPerPartition",
    "failOnDataLoss",
    "groupIdPrefix",
)


class UnknownOptionError(ValueError):
    """Raised when a source is given an unsupported option."""


def check_options(
    options: Mapping[str, object],
    known_options: Collection[str],
    open_prefix: str | None = None,
) -> None:
    """Reject options that are not in ``known_options`` (case-insensitive) and do not start with ``open_prefix``."""
    canonical_names = {name.lower(): name for name in known_options}
    for name in options:
        if name.lower() in canonical_names or (
            open_prefix and name.startswith(open_prefix)
        ):
            continue
        close_matches = difflib.get_close_matches(name.lower(), canonical_names, n=1)
        hint = (
            f"did you mean {canonical_names[close_matches[0]]!r}?"
            if close_matches
            else f"known options: {', '.join(known_options)}"
        )
        raise UnknownOptionError(f"unknown source option {name!r}; {hint}")

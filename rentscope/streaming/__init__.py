"""Structured Streaming jobs: incremental curation, continuous staging and quoting.

All three read landed files with the file source, run with ``trigger(availableNow=True)``
(process what has landed, then stop) and keep their progress in a checkpoint folder, so
a restart after a stop reads only files not yet committed.
"""


def table_glob(folder: str, name: str) -> str:
    """A file-source path for one landed table, a single file or a folder.

    The bracket makes it a pattern, which the source needs for a single file, that matches nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"

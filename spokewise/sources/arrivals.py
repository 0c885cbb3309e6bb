"""Incrementally read the feed files that have not yet been merged into a stored table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from spokewise.sources.store import Transaction
from spokewise.sources.tables import Tables


def read_unmerged_rows(txn: Transaction, tables: Tables, feed: str) -> DataFrame | None:
    """Return the rows of the feed's new or modified files, or None if there are no such files.

    A short digest of each current file is recorded in the transaction, so files count as merged
    only once it commits. Files are identified by path, size and modification time rather than by
    content, so late-arriving rows are never missed. A DataFrame feed is returned in full.
    """
    if (listing := tables.listing(feed)) is None:
        return tables[feed]
    paths_by_digest = {
        hashlib.blake2b(str(tuple(file)).encode(), digest_size=8).hexdigest(): file.path
        for file in listing.collect()
    }
    merged_digests = set(txn.notes.get(f"{feed}_files", ()))
    new_paths = [
        path for digest, path in paths_by_digest.items() if digest not in merged_digests
    ]
    if not new_paths:
        return None
    txn.notes[f"{feed}_files"] = sorted(paths_by_digest)
    return tables.read_files(feed, new_paths)

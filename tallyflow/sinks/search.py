"""Search index documents sent in bulk requests from the executors.

Each task batches its documents into newline-delimited bulk bodies and posts
them to ``<url>/_bulk``.  Documents carry no id unless one is given, so a
rerun adds copies, as the jobs that build them intend.  The transport is a
parameter: the default posts over HTTP; tests pass one that writes files.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

Transport = Callable[[str, str], None]


def bulk_body(docs: Iterable[tuple[str, str | None, str, str | None]]) -> str:
    """NDJSON bulk body for ``(index, doc_type, source_json, doc_id)`` tuples."""
    lines = []
    for index, doc_type, source, doc_id in docs:
        action: dict[str, str] = {"_index": index}
        if doc_type:
            action["_type"] = doc_type
        if doc_id is not None:
            action["_id"] = doc_id
        lines.append(json.dumps({"index": action}))
        lines.append(source)
    return "\n".join(lines) + "\n"


def http_transport(url: str, body: str) -> None:
    req = urllib.request.Request(
        f"{url.rstrip('/')}/_bulk",
        data=body.encode("utf-8"),
        headers={"Content-Type": "application/x-ndjson"},
        method="POST",
    )
    with urllib.request.urlopen(req, timeout=60) as resp:
        result = json.loads(resp.read())
    if result.get("errors"):
        raise RuntimeError("bulk request had failed items")


def send_bulk(
    docs: DataFrame,
    url: str,
    batch_size: int = 500,
    transport: Transport | None = None,
    include_type: bool = True,
    id_col: str | None = None,
) -> None:
    """Index every row of ``docs`` (``index_name``, ``doc_type``, ``source``) at ``url``."""
    send = transport or http_transport
    cols = ["index_name", "doc_type", "source"] + ([id_col] if id_col else [])
    rows = docs.select(*cols)

    def post_partition(it: Iterable) -> None:
        batch = []
        for r in it:
            batch.append((r[0], r[1] if include_type else None, r[2], r[3] if id_col else None))
            if len(batch) >= batch_size:
                send(url, bulk_body(batch))
                batch = []
        if batch:
            send(url, bulk_body(batch))

    rows.foreachPartition(post_partition)

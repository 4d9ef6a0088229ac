"""Paginated object store listing, split by key range so that a flat directory can be listed in parallel.

The store returns sorted pages of keys for a given prefix and start key. Each task reads a limited
number of pages from its range. If keys remain, it splits the rest of the range at points derived by
replacing a character of the last key with a higher one, and other tasks list the subranges.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC
from importlib import import_module
from importlib.util import find_spec
from itertools import pairwise
from os.path import commonprefix
from typing import Any

from adloom.schemas import STRING, build_schema

# A key range runs from ``after`` (exclusive) to ``until`` (inclusive). Null means unbounded.
KEY_RANGE_SCHEMA = build_schema(after=STRING, until=STRING)
PAGE_SIZE = 1000
PAGES_PER_RANGE = 20

# Client factories by URI scheme. Register any store whose client supports S3's ``list_objects_v2``.
CLIENT_FACTORIES: dict[str, Callable[[], Any]] = {}
if find_spec("boto3"):
    CLIENT_FACTORIES |= dict.fromkeys(
        ("s3", "s3a", "s3n"), lambda: import_module("boto3").client("s3")
    )

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


@dataclass(frozen=True)
class PagedFolder:
    """The objects in a bucket under the key prefix ``base``. Paths are relative to that prefix."""

    connect: Callable[[], Any]
    bucket: str
    base: str

    @classmethod
    def at(cls, location: str) -> "PagedFolder | None":
        """Return the folder at a fully qualified URI, or None if its scheme has no registered client."""
        scheme, _, rest = location.partition(":")
        if scheme not in CLIENT_FACTORIES:
            return None
        bucket, _, folder = rest.removeprefix("//").partition("/")
        return cls(CLIENT_FACTORIES[scheme], bucket, folder and f"{folder}/")

    def list_ranges(self, prefix: str, key_ranges: Iterator[dict]) -> Iterator[dict]:
        """Yield the first files matching ``prefix`` in each key range, then subranges covering the rest."""
        client = None
        for key_range in key_ranges:
            client = client or self.connect()
            yield from self._list_range(
                client, prefix, key_range["after"] or "", key_range["until"]
            )

    def _list_range(
        self, client: Any, prefix: str, after: str, until: str | None
    ) -> Iterator[dict]:
        # Many ranges are empty and the API takes no end key, so probe bounded ranges with a single key first.
        page_params = {
            "StartAfter": self.base + after,
            "MaxKeys": PAGE_SIZE if until is None else 1,
        }
        listed_paths = []
        while len(listed_paths) < PAGE_SIZE * PAGES_PER_RANGE:
            page = client.list_objects_v2(
                Bucket=self.bucket, Prefix=self.base + prefix, **page_params
            )
            for obj in page.get("Contents", ()):
                path = obj["Key"].removeprefix(self.base)
                if until is not None and path > until:
                    return
                listed_paths.append(path)
                if not path.endswith("/"):
                    modified_at = (
                        obj["LastModified"].astimezone(UTC).replace(tzinfo=None)
                    )
                    yield {
                        "path": path,
                        "size_bytes": obj["Size"],
                        "modified_at": modified_at,
                    }
            if not page["IsTruncated"]:
                return
            page_params = {
                "ContinuationToken": page["NextContinuationToken"],
                "MaxKeys": PAGE_SIZE,
            }
        split_points = [
            point
            for point in _split_points_after(listed_paths, len(prefix))
            if until is None or point < until
        ]
        yield from (
            {"after": lower, "until": upper}
            for lower, upper in pairwise([listed_paths[-1], *split_points, until])
        )


def _split_points_after(paths: list[str], prefix_length: int) -> list[str]:
    """Return sorted split points greater than all ``paths``, dense near the last path and sparser beyond.

    Each is a prefix of the last path with its final character increased, at a position from ``prefix_length``
    to the first one where ``paths`` differ. A split point that matches no real keys costs only one request.
    """
    last_path = paths[-1]
    observed_chars = {char for path in paths for char in path[prefix_length:]}
    split_points = []
    for position in range(
        prefix_length, min(len(commonprefix(paths)) + 1, len(last_path))
    ):
        candidate_chars = observed_chars.union(
            *[alphabet for alphabet in _ALPHABETS if last_path[position] in alphabet]
        )
        split_points += [
            last_path[:position] + char
            for char in candidate_chars
            if char > last_path[position]
        ]
    return sorted(split_points)

"""A stand-in for the API in tests: it answers with the attempts of a Parquet file of landed responses."""

import pyarrow.parquet as pq


class Replay:
    """The n-th request of a path gets its n-th recorded attempt, then the last one again; unknown paths are a 404."""

    def __init__(self, options):
        self.attempts, seen = {}, set()
        rows = pq.read_table(options["recorded"]).to_pylist()
        for r in sorted(rows, key=lambda r: (r["attempt"], r["fetched_at"], r["request_id"])):
            if r["request_id"] not in seen and options.get("source", r["source"]) == r["source"]:
                seen.add(r["request_id"])
                self.attempts.setdefault(r["path"], []).append((r["status"], r["body"]))

    def get(self, path, headers):
        left = self.attempts.get(path, [(404, None)])
        return left.pop(0) if len(left) > 1 else left[0]

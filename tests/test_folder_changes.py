"""Episodes replaced or removed in the folder, against plain Python over the test tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from talefinder.operators.changefeed import live_rows
from talefinder.operators.index import current_entries
from talefinder.session import new_work_dir
from talefinder.sources.tables import read_table
from talefinder.streaming.withdraw import WithdrawTables, withdraw
from tests.conftest import bag


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_removed_episodes_leave_every_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    audio, raw, changes, chunks = (read_table(spark, root, n) for n in ("audio_files", "raw_transcripts", "clean_changes", "chunk_vectors"))
    here = {r.path.rsplit("/", 1)[-1] for r in audio.select("path").collect()}
    want = defaultdict(lambda: [0, 0, 0])
    before = [t.collect() for t in (raw, live_rows(changes), current_entries(chunks))]
    for i, rows in enumerate(before):
        for r in rows:
            if r.filename not in here:
                want[r.filename][i] += 1
    out = WithdrawTables.at(new_work_dir(spark, "withdraw-test"))
    got = withdraw(audio, raw, changes, chunks, out).collect()
    assert {r.filename: list(r)[1:] for r in got} == want and len(got) == len(want) > 0

    now = [out.raw.read(spark), changes.unionByName(out.changes.read(spark)), chunks.unionByName(out.index.read(spark))]
    left = [now[0], live_rows(now[1]), current_entries(now[2]).select(*current_entries(chunks).columns)]
    for old, table in zip(before, left):
        assert bag(table.collect()) == bag(r for r in old if r.filename in here)
    assert withdraw(audio, *now, WithdrawTables.at(new_work_dir(spark, "withdraw-test"))).count() == 0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from barloom.llm.arrays import run_offsets
from barloom.llm.blocks import Blocks
from barloom.llm.routing import (
    Hop,
    ShardRoutes,
    unpack_envelopes,
    envelope_schema,
    unpack,
)
from tests.metrics import collect_plan_nodes, sum_metric


def make_messages_for_all_shards(block, n_shards):
    """Build one message per shard, with a key that encodes the source block and destination shard."""
    shards = np.arange(n_shards)
    sender = pa.table({"block": pa.array([block], pa.int32())})
    return ShardRoutes(shards).requests(sender, keys=block * n_shards + shards)


@pytest.mark.parametrize("max_fan_out", [1, 1000])
@pytest.mark.parametrize("n_shards", [0, 1, 2, 17])
def test_messages_round_trip_through_envelopes(n_shards, max_fan_out):
    messages = make_messages_for_all_shards(3, n_shards)
    envelopes = Hop("block", 5, "shard", max(n_shards, 1), max_fan_out).seal(
        messages.sort_by([("shard", "descending")])
    )
    assert (
        unpack_envelopes(envelopes).sort_by("shard").to_pylist() == messages.to_pylist()
    )


def test_envelopes_with_different_schemas_can_be_combined():
    hop = Hop("block", 1, "shard", 4)
    messages = make_messages_for_all_shards(0, 4)
    envelope_tables = [
        hop.seal(messages),
        hop.seal(messages.slice(2).rename_columns({"keys": "others"})),
    ]
    combined = unpack_envelopes(
        pa.concat_tables(envelope_tables, promote_options="default")
    )
    assert [list(part) for part in unpack(combined["keys"], np.int64)] == [
        [0, 1, 2, 3],
        [0, 1, 2, 3, 4, 4, 4],
    ]
    assert [list(part) for part in unpack(combined["others"], np.int64)] == [
        [2, 3],
        [0, 0, 0, 0, 0, 1, 2],
    ]


def test_sender_fan_out_is_square_root_of_receiver_count():
    n = 1_000_000
    envelopes = Hop("block", n, "shard", n).seal(make_messages_for_all_shards(7, n))
    assert len(envelopes) == 1000
    assert envelopes.nbytes < 4 * n


def test_relay_load_is_balanced():
    n = 150
    hop = Hop("block", n, "shard", n, max_fan_out=10)
    envelopes = pa.concat_tables(
        hop.seal(make_messages_for_all_shards(block, n)) for block in range(n)
    ).sort_by("address")
    offsets = run_offsets(envelopes["address"].to_numpy())
    loads = [
        len(unpack_envelopes(envelopes.slice(start, size)))
        for start, size in zip(offsets, np.diff(offsets))
    ]
    assert sum(loads) == n * n and max(loads) < 1.2 * n


def test_relays_deliver_all_messages_with_fewer_shuffle_records(spark):
    n = 64
    hop = Hop("block", 64, "shard", 64, max_fan_out=10)

    def send(batches):
        for block in (
            row for batch in batches for row in pa.table(batch).to_batches(1)
        ):
            keys = block["block"][0].as_py() * n + np.arange(n)
            yield from hop.seal(
                ShardRoutes(keys % n).requests(block, keys=keys)
            ).to_batches()

    def receive(envelopes):
        keys = unpack(unpack_envelopes(envelopes)["keys"], np.int64)[0]
        return pa.table(
            {"shard": pa.repeat(pc.max(envelopes["address"]), len(keys)), "key": keys}
        )

    envelopes = (
        spark.range(n)
        .selectExpr("int(id) AS block")
        .mapInArrow(send, envelope_schema(["keys"]))
    )
    received = hop.deliver(envelopes).applyInArrow(receive, "shard int, key bigint")
    assert (
        sum_metric(collect_plan_nodes(received, "Exchange"), "shuffleRecordsWritten")
        == 2 * n * 8
    )
    assert sorted((key, shard) for shard, key in received.collect()) == [
        (key, key % n) for key in range(n * n)
    ]


def test_identical_rows_are_distributed_evenly_across_blocks(spark):
    blocks = Blocks.of(
        spark.range(1_000_000).selectExpr("7L AS doc_id", "'the same' AS text"),
        4_000_000,
    )
    sizes = [size for _, size in blocks.rows.groupBy("block").count().collect()]
    assert len(sizes) == blocks.count > 10
    assert sum(sizes) == 1_000_000 and max(sizes) < 1.1 * min(sizes)

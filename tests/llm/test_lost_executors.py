"""An iterative operator must return the same result if all executor state is lost after each step."""

from quayside.llm.suffix_dedup import with_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


def test_executor_loss_does_not_change_result(spark, monkeypatch):
    rows = [*enumerate(TextGenerator(18).patchwork(10))]
    docs = documents(spark, rows).repartition(3, "doc_id")
    original_checkpoint = type(docs).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_with_executor_loss)
    actual = [
        (row.doc_id, [*map(tuple, row.spans)])
        for row in with_repeated_bytes(docs).collect()
    ]
    removed = brute_force.find_repeated_bytes(rows, 100)
    assert_same_rows(
        actual,
        [
            (doc_id, brute_force.positions_to_spans(removed[doc_id]))
            for doc_id, _ in rows
        ],
    )

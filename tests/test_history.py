"""Merging export slices into the history of every bug."""

import itertools

from bugscope.operators.history import known_changes, state_intervals
from bugscope.operators.rows import profiled_rows
from bugscope.plans.history import merge_history, read_history
from bugscope.session import fresh_dir
from bugscope.sources.writers import write_batch

from tests.compare import canon
from tests.test_current_state import rows


def test_slices_in_any_order_and_again(spark):
    # Made-up rows. The late slice reopens bug 1 between two rows of the same state.
    parts = [
        rows(spark, (1, "a", "NEW", 2, 5), (1, "a", "NEW", 6, 7), (2, "a", "NEW", 3, 5), (1, "b", "NEW", 1, 5)),
        rows(spark, (1, "a", "REOPENED", 4, 9), (2, "a", "OLD", 1, 9)),
        rows(spark, (2, "a", "FIXED", 3, 6), (3, "c", "NEW", 1, 1)),
    ]
    want = [(b, s, f.day, u and u.day) for b, s, f, u in [
        (r.bug_id, r.status, r.valid_from, r.valid_to) for r in state_intervals(known_changes(profiled_rows(parts[0].union(parts[1]).union(parts[2])))).where("dataset = 'a'").collect()]]
    assert sorted(want, key=str) == sorted([(1, "NEW", 2, 4), (1, "REOPENED", 4, 6), (1, "NEW", 6, None), (2, "OLD", 1, 3), (2, "FIXED", 3, None)], key=str)
    results = []
    for order in itertools.islice(itertools.permutations(parts), 0, 6, 2):
        table = f"{fresh_dir(spark, 'test-history')}/table"
        for part in (*order, order[0]):
            merge_history(spark, table, part)
        results.append(canon(read_history(spark, table).collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) == 7

    # What a stopped merge wrote stays unseen, also after the next one.
    write_batch(known_changes(profiled_rows(rows(spark, (9, "a", "HALF", 1, 1)))), f"{table}/changes", 50, ("dataset",))
    merge_history(spark, table, parts[0])
    assert canon(read_history(spark, table).collect()) == results[0]

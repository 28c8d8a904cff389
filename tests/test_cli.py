"""The command-line jobs run end to end on a small folder."""

import bz2
import os

from bugscope.cli import main

from tests.conftest import data_root
from tests.test_exports import LINES


def test_raw_exports_are_profiled_with_the_names_beside_them(spark, tmp_path):
    from bugscope.plans.profile import read_store, scalar_table

    exports = tmp_path / "some exports"
    exports.mkdir()
    (exports / "alpha beta.csv").write_text("\n".join(LINES), encoding="utf-8")
    (exports / "empty.csv").write_text("no bug here\n", encoding="utf-8")
    (exports / "names.txt").write_text("Sara\nnobody\n", encoding="utf-8")
    store = str(tmp_path / "store")
    paths = [str(exports / name) for name in ("alpha beta.csv", "empty.csv")]
    main(["profile", "--tables", f"{data_root()}/sf0.001", "--exports", *paths, "--store", store])
    got = {r["dataset"]: (r["tot_bugs"], r["memory_bugs"], r["italian_users"]) for r in scalar_table(read_store(spark, store)).collect()}
    assert got == {"alpha beta": (5, 1, 1), "empty": (0, 0, 0)}

"""Cells are packed before being shuffled into bands, so saving a grid never sorts or shuffles individual cells."""

from __future__ import annotations

import numpy as np
from tests.test_shuffles import collect_shuffle_columns


def test_saving_all_scans_does_not_shuffle_individual_cells(
    spark, odd_folder, written_plans
):
    shuffle_columns = collect_shuffle_columns(
        spark, odd_folder, "regrid_every_scan_job", written_plans
    )
    assert not any({"iy", "at"} & columns for columns in shuffle_columns)

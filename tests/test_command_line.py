"""Jobs that need files or a lasting warehouse, run as from the command line."""

from __future__ import annotations

import pytest
from tillhouse.__main__ import main
from tillhouse.sources.csv_files import write_feed_files


def test_a_missing_folder_is_named(capsys):
    with pytest.raises(SystemExit):
        main(["nightly_run", "store", "--files", "x"])
    assert "--warehouse" in capsys.readouterr().err

import json

import pytest

from tallyweir.llm.__main__ import COMMANDS, main
from tallyweir.llm.plans import VOCABULARY_SETTING
from tallyweir.llm.tables import SCHEMAS
from tests.helpers import write_parquet
from tests.llm.corpus import decode_stored_texts


@pytest.mark.parametrize("name", COMMANDS)
def test_command_help_includes_description(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_commands_can_be_chained(spark, tmp_path, vocabulary):
    write_parquet(
        tmp_path / "0/part.parquet",
        [(1, "a b a b c", "en", "x"), (2, "d", "en", "y")],
        SCHEMAS["documents"],
    )
    (tmp_path / "weights.json").write_text(json.dumps({"x": 1}))
    steps = [
        ["mix", f"--weights-file={tmp_path}/weights.json"],
        ["cut-repeats", "--window=2"],
        ["write-shards", f"--vocabulary-file={spark.conf.get(VOCABULARY_SETTING)}"],
    ]
    for i, step in enumerate(steps):
        main([*step, f"--source={tmp_path}/{i}", f"--output={tmp_path}/{i + 1}"])
    assert decode_stored_texts(f"{tmp_path}/3", vocabulary) == ["a b c"]

"""Tailing script files emits each complete line exactly once, regardless of batch and partition boundaries."""

from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.building import make_script_lines, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tillbook.sources import outputs
from tillbook.sources.growing import ScriptTailDataSource, follow_script_files
from tillbook.sources.outputs import OutputFolder
from tillbook.streaming.console import read_script_accounts, stream_script_files


def parse_complete_lines(content: bytes) -> list[tuple[int, str]]:
    lines = content.split(b"\n")[:-1]
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    return [
        (offset, line.removesuffix(b"\r").decode(errors="replace"))
        for offset, line in zip(offsets, lines)
    ]


def make_stream_reader(folder, task_bytes: int = 100):
    return ScriptTailDataSource(
        {"folder": f"file:{folder}", "task_bytes": task_bytes}
    ).streamReader(None)


# Some of these byte sequences are intentionally invalid UTF-8.
@given(
    pieces=st.lists(
        st.sampled_from(
            [b"\n", b"\r", b"a", "😀".encode(), b"\xff", b"\xe2\x82", b"x" * 700]
        ),
        max_size=25,
    ),
    cuts=st.lists(st.floats(0, 1), max_size=5),
    task_bytes=st.sampled_from([3, 500, 2**20]),
)
def test_lines_are_independent_of_batch_and_partition_boundaries(
    tmp_path_factory, pieces, cuts, task_bytes
):
    folder = tmp_path_factory.mktemp("cuts")
    content = b"".join(pieces)
    reader = make_stream_reader(folder, task_bytes)
    offsets = [reader.initialOffset()]
    for fraction in [*sorted(cuts), 1]:
        (folder / "-7.txt").write_bytes(content[: round(fraction * len(content))])
        offsets.append(reader.latestOffset())
    partitions = (
        partition
        for start, end in pairwise(offsets)
        for partition in reader.partitions(start, end)
    )
    actual = [
        tuple(line.values())
        for partition in partitions
        for batch in reader.read(partition)
        for line in batch.to_pylist()
    ]
    assert actual == [(-7, *line) for line in parse_complete_lines(content)]


def test_misnamed_and_truncated_files_raise_errors(spark, tmp_path):
    for name in ("1.txt", "_SUCCESS", ".2.txt.part"):
        (tmp_path / name).write_text("0\n")
    assert make_stream_reader(tmp_path).latestOffset() == {"1": 2}
    with pytest.raises(ValueError, match="shrunk"):
        make_stream_reader(tmp_path).partitions({"1": 3}, {"1": 2})
    (tmp_path / "01.txt").touch()
    with pytest.raises(ValueError, match="01.txt"):
        make_stream_reader(tmp_path).latestOffset()
    with pytest.raises(FileNotFoundError):
        stream_script_files(spark, str(tmp_path))


def test_growing_files_yield_correct_lines_and_accounts_after_crashes(
    spark, tmp_path, awkward_rows, monkeypatch
):
    distinct_rows = sorted(
        {tuple(row.values()) for row in awkward_rows["console_lines"]},
        key=itemgetter(0, 1),
    )
    contents = {
        key: "".join(f"{text or ''}\n" for *_, text in group).encode()
        for key, group in groupby(distinct_rows, itemgetter(0))
    }
    contents[-1] = "1\r\nZoë\r\nY\r\n2\r\nPHP\r\n10".encode()
    (tmp_path / "scripts").mkdir()
    low_limit_spark = spark.newSession()
    rng = Random(2)
    mark_complete = outputs.touch
    low_limit_spark.conf.set("spark.tillbook.maxKeyRows", 60)

    def crash_on_commit(spark, name):
        if run_index == 1:
            mark_complete(spark, name)
        raise InterruptedError("staged crash")

    for run_index in range(4):
        for key, content in contents.items():
            size = (
                (6, 8, 20, 99)[run_index]
                if key < 0
                else int(len(content) * (run_index + rng.random()) / 3)
            )
            (tmp_path / "scripts" / f"{key}.txt").write_bytes(content[:size])
        if run_index in (1, 2):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="staged crash"
            ):
                patch.setattr(outputs, "touch", crash_on_commit)
                stream_script_files(low_limit_spark, str(tmp_path), tmp_path / "out")
        else:
            result_df = stream_script_files(
                low_limit_spark, str(tmp_path), tmp_path / "out"
            )

    lines = {key: parse_complete_lines(content) for key, content in contents.items()}
    assert_same_rows(
        result_df,
        [
            (key, line_no, *line)
            for key, group in lines.items()
            for line_no, line in enumerate(group, 1)
        ],
    )
    console_rows = [
        row
        for key, group in lines.items()
        for row in make_script_lines(key, *(text for _, text in group))
    ]
    accounts_df = read_script_accounts(OutputFolder(spark, tmp_path / "out"))
    assert_matches_sql(
        accounts_df,
        "stream_console_scripts",
        write_tables(tmp_path / "table", console_lines=console_rows),
    )


def test_small_files_are_combined_into_one_arrow_batch(tmp_path):
    for key in range(100):
        (tmp_path / f"{key}.txt").write_text("1\nAna\nY")
    reader = make_stream_reader(tmp_path, 16 << 20)
    (partition,) = reader.partitions(reader.initialOffset(), reader.latestOffset())
    (batch,) = reader.read(partition)
    actual = sorted(tuple(line.values()) for line in batch.to_pylist())
    assert actual == [
        (key, *line) for key in range(100) for line in [(0, "1"), (2, "Ana")]
    ]


def test_two_spark_sessions_can_tail_files(spark, tmp_path):
    for session in (spark, spark.newSession()):
        assert follow_script_files(session, str(tmp_path)).isStreaming

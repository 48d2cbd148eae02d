import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebell.llm.tasks import slice_batches_by_size, create_shared, open_input_file


@given(st.lists(st.none() | st.text(max_size=30)))
def test_slices_preserve_rows_and_exceed_max_bytes_by_at_most_one_row(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches_by_size([batch], "text", max_bytes=20)
    ]
    assert sum(slices, []) == texts
    assert all(
        len("".join(filter(None, slice_texts[:-1])).encode()) < 20
        for slice_texts in slices
    )


def test_failed_write_leaves_no_visible_file_and_retry_overwrites_committed_file(
    tmp_path,
):
    uri = f"file:{tmp_path}/part.warc.gz"
    with pytest.raises(OSError, match="executor lost"), create_shared(uri) as stream:
        stream.write(b"half")
        raise OSError("executor lost")
    assert list(tmp_path.glob("[!.]*")) == []

    for content in (b"first attempt", b"second"):
        with create_shared(uri) as stream:
            stream.write(content)
    with open_input_file(uri) as file:
        assert file.read() == b"second"

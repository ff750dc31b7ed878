import pytest

from lakeferry.llm import frames


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def join_plan(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch, as_if_large: None
) -> str:
    """Parametrize a test over the strategies used to join findings to documents at different corpus sizes."""
    if request.param != "broadcast":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_FILTER_BLOCKS", 0)
    return request.param

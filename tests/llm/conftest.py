import pytest

from clickmill.llm import personal_data, quality
from clickmill.operators.ordering import broadcast_if_small


@pytest.fixture
def no_broadcasts(many_slices, monkeypatch):
    """Treat every table as too large to broadcast, as it would be in a large corpus."""
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setattr(personal_data, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(quality, "_MAX_BROADCAST_GROUPS", -1)

"""What workers keep between tasks."""

import gc
import weakref

from cyclewise.llm.held import held


class Model:
    def __init__(self):
        self.own = self


def test_the_next_object_frees_one_that_refers_to_itself():
    gc.disable()
    try:
        first = weakref.ref(held("first", Model))
        assert first() is held("first", Model)
        held("second", Model)
        assert first() is None
    finally:
        gc.enable()

"""Fake chat model for tests."""

import sys

from pyspark import cloudpickle

from clickmere.sources.models import RequestRejectedError

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeChatModel:
    """A fake that returns a fixed reply or echoes the prompt, rejecting text with ``refused``."""

    name = "fake"

    def __init__(self, reply=None, refused="\0"):
        self.reply, self.refused = reply, refused

    def chat(self, prompt, system_prompt=None):
        if self.refused in prompt:
            raise RequestRejectedError("refused")
        return self.reply or prompt

    def embed(self, texts):
        return [[float(len(self.chat(text)))] for text in texts]

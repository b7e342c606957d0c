"""Clients for hosted language and embedding models with an OpenAI-compatible API."""

from __future__ import annotations

import json
import random
import time
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from clickmere.session import get_setting

# HTTP statuses for request-specific errors, such as an oversized or content-filtered prompt.
_REJECTED_STATUS_CODES = {400, 413, 422}
# HTTP statuses for transient errors.
_RETRYABLE_STATUS_CODES = {408, 409, 429, 500, 502, 503, 504}


class ModelCallError(RuntimeError):
    """A single model request failed. Other requests may still succeed."""


class RequestRejectedError(ModelCallError):
    """The model rejected a request because of its content, so retrying will not help."""


class ChatModel(Protocol):
    """Chat model interface. Must be picklable and thread-safe for use on executors."""

    name: str

    def chat(self, prompt: str, system_prompt: str | None = None) -> str:
        """Return the raw response text, or raise ``ModelCallError`` if there is none."""


class EmbeddingModel(Protocol):
    """Embedding model interface. Must be picklable and thread-safe for use on executors."""

    name: str

    def embed(self, texts: Sequence[str]) -> list[list[float]]:
        """Return one embedding per text in input order, or raise ``ModelCallError`` on failure."""


@dataclass(frozen=True)
class HostedModel:
    """Client for a model served from an HTTP endpoint.

    Rate limits and outages are retried with exponential backoff and jitter. An invalid API key or
    endpoint would fail every request, so it fails the job without retrying.
    """

    name: str
    url: str
    token: str = field(repr=False)
    attempts: int = 5
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 60.0

    @classmethod
    def from_settings(cls, spark: SparkSession, role: str) -> HostedModel:
        """Create a client from the settings ``<role>.model``, ``<role>.url``, ``<role>.token``."""
        keys = ("model", "url", "token")
        return cls(
            *(get_setting(spark, f"{role}.{key}", required=True) for key in keys)
        )

    def chat(self, prompt: str, system_prompt: str | None = None) -> str:
        """Request a single chat completion at temperature 0."""
        turns = [("system", system_prompt), ("user", prompt)]
        messages = [
            {"role": role, "content": text} for role, text in turns if text is not None
        ]
        response = self._post(
            "chat/completions", {"messages": messages, "temperature": 0}
        )
        match response:
            case {"choices": [{"message": {"content": str(text)}}, *_]}:
                return text
        raise ModelCallError(f"{self.name} replied without a text.")

    def embed(self, texts: Sequence[str]) -> list[list[float]]:
        """Embed a batch of texts in a single request."""
        response = self._post("embeddings", {"input": list(texts)})
        items = sorted(response.get("data", []), key=lambda item: item["index"])
        if len(items) != len(texts):
            raise ModelCallError(
                f"{self.name} returned {len(items)} vectors for {len(texts)} texts."
            )
        return [item["embedding"] for item in items]

    def _post(self, route: str, body: dict) -> dict:
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{route}",
            data=json.dumps({"model": self.name, **body}).encode(),
            headers={
                "Authorization": f"Bearer {self.token}",
                "Content-Type": "application/json",
            },
        )
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(1, 2)
                )
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except HTTPError as error:
                if error.code in _REJECTED_STATUS_CODES:
                    raise RequestRejectedError(
                        f"{self.name} refused the request: {error}"
                    ) from error
                if error.code not in _RETRYABLE_STATUS_CODES:
                    raise
                last_error = error
            except (OSError, HTTPException, json.JSONDecodeError) as error:
                last_error = error
        raise ModelCallError(
            f"{self.name} gave no answer in {self.attempts} attempts: {last_error}"
        )

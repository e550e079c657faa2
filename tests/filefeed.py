"""A feed source whose requests are answered from files, for tests without a network."""

from __future__ import annotations

import json
import os

from outagelens.sources.rest import FeedReader, OutageFeedSource


def answer(url: str, params: dict, timeout: float):
    """The next of the answers that the file of this page lists; its last one is repeated. Every request is noted."""
    path = os.path.join(url, f"page-{params['offset']}.json")
    with open(os.path.join(url, "requests"), "a") as log:
        log.write(f"{params['offset']}\n")
    if not os.path.exists(path):
        return 404, None, "HTTP 404"
    with open(path) as file:
        answers = json.load(file)
    with open(os.path.join(url, "requests")) as log:
        nth = log.read().split().count(str(params["offset"]))
    status, text = answers[min(nth, len(answers)) - 1]
    return status, text, None


class FileReader(FeedReader):
    get = staticmethod(answer)


class FileFeed(OutageFeedSource):
    @classmethod
    def name(cls) -> str:
        return "feed_from_files"

    def reader(self, schema):
        return FileReader(self.options)

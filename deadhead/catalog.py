"""Registry of jobs by name. A job is a public function that takes a session and a source and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from deadhead import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _find_jobs() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(func)
                ):
                    yield name, func


JOBS = dict(_find_jobs())

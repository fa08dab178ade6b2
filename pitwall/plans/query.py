"""Turn a function of the conformed model into a job of (spark, folder).

Every report in the library is written against `Model`, the lazily built
set of conformed tables.  `@query` gives it the calling convention used by
schedulers and tests: `fn(spark, folder, **params) -> DataFrame`, while
`fn.build(model, **params)` stays available for composing jobs that share
one model.
"""

from __future__ import annotations

import functools


def query(fn):
    @functools.wraps(fn)
    def run(spark, folder, **params):
        from pitwall.plans.model import Model

        return fn(Model.from_folder(spark, folder), **params)

    run.build = fn
    return run

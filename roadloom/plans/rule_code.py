"""Fingerprint and serialize a function with its dependencies, so that it can run without its source code.

Both cover the function's bytecode, defaults, closure and referenced globals, recursing into every user-defined
helper, class and UDF. Installed libraries, modules imported inside a function and files it reads are tracked by
name only. Source file names, line numbers, comments and docstrings do not affect the fingerprint.
"""

from __future__ import annotations

import copy
import dis
import hashlib
import io
import pickle
import sys
import threading
from collections.abc import Callable, Iterator
from pathlib import Path
from types import CodeType, FunctionType, ModuleType
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, sha2, struct, to_json
from pyspark.sql.udf import UserDefinedFunction

# Packages that are never treated as user code, and packages that a UDF's type hints may reference.
PLATFORM_PACKAGES = sys.stdlib_module_names | {
    "pyspark",
    "py4j",
    "numpy",
    "pandas",
    "pyarrow",
}
_TYPE_HINT_PACKAGES = {"pandas", "pyarrow", "typing", "collections"}
# Class and module attributes that do not affect behaviour.
_IGNORED_ATTRIBUTES = {
    *(
        "__doc__",
        "__module__",
        "__firstlineno__",
        "__slotnames__",
        "__dict__",
        "__weakref__",
        "_abc_impl",
    ),
    *(
        "__builtins__",
        "__cached__",
        "__file__",
        "__loader__",
        "__path__",
        "__spec__",
        "__static_attributes__",
    ),
}
_REGISTRATION_LOCK = threading.Lock()


class CapturedCode:
    """A callable and its ``fingerprint``, which is stable across sessions for the same code and values.

    DataFrames are fingerprinted by content and broadcast variables by value. A captured ``Column`` could contain
    arbitrary code, so it raises ``ValueError``.
    """

    def __init__(self, function: Callable):
        self._function = function
        self._own_packages = {_top_level_package(__name__)}
        self._own_modules: set[str] = set()
        self._known: dict[int, tuple[Any, str]] = {}
        self.fingerprint = self._digest(function, is_given=True)

    def pack(self) -> tuple[bytes, list[DataFrame]]:
        """Return the pickled bytes for ``deserialize_callable`` and the DataFrames they reference by index."""
        pickler = _Pickler(buffer := io.BytesIO())
        with _REGISTRATION_LOCK:
            module_names = (
                self._own_modules & sys.modules.keys()
            ) - cloudpickle.list_registry_pickle_by_value()
            for name in module_names:
                cloudpickle.register_pickle_by_value(sys.modules[name])
            try:
                pickler.dump(self._function)
            finally:
                for name in module_names:
                    cloudpickle.unregister_pickle_by_value(sys.modules[name])
        return buffer.getvalue(), pickler.tables

    def _digest(self, value: Any, is_given: bool) -> str:
        """Hash a value recursively. ``is_given`` marks values passed by the caller, not reached through a function."""
        if value is None or type(value) in (bool, int, float, complex, str, bytes):
            return repr(value)
        if id(value) not in self._known:
            self._known[id(value)] = value, "a cycle"
            is_given = is_given and not isinstance(value, (type, ModuleType))
            parts = self._parts(value, is_given)
            digests = [
                self._digest(part, is_given and not isinstance(value, FunctionType))
                for part in parts
            ]
            if type(value) in (set, frozenset, dict):
                digests.sort()
            self._known[id(value)] = (
                value,
                hashlib.sha256(
                    repr([type(value).__name__, digests]).encode()
                ).hexdigest(),
            )
        return self._known[id(value)][1]

    def _parts(self, value: Any, is_given: bool) -> list[Any]:
        """Return the components that determine a value's behaviour."""
        if isinstance(value, (Column, JavaObject)):
            raise ValueError(
                "a rule cannot be stored with a Column or window made outside it; make it inside the rule"
            )
        if isinstance(value, DataFrame):
            return [value.schema.simpleString(), _checksum(value)]
        if isinstance(value, (Broadcast, SparkSession)):
            return [value.value] if isinstance(value, Broadcast) else []
        if type(value) in (list, tuple, set, frozenset, dict):
            return list(value.items() if isinstance(value, dict) else value)
        if isinstance(value, CodeType):
            return _normalize_bytecode(value)
        if reduced := _reduce_udf_or_cache(value):
            return list(reduced[1])
        if isinstance(value, (FunctionType, type, ModuleType)):
            return self._definition(value, is_given)
        reducer = cloudpickle.Pickler.dispatch_table.get(type(value))
        reduced = reducer(value) if reducer else value.__reduce_ex__(4)
        return (
            [reduced]
            if isinstance(reduced, str)
            else [list(x) if isinstance(x, Iterator) else x for x in reduced]
        )

    def _definition(
        self, value: FunctionType | type | ModuleType, is_given: bool
    ) -> list[Any]:
        module = _module_name(value)
        is_nested = "<locals>" in getattr(value, "__qualname__", "")
        if not self._is_own(module, is_given) and not is_nested:
            return [module, value.__name__]
        if not isinstance(value, FunctionType):
            members = {
                name: member
                for name, member in vars(value).items()
                if name not in _IGNORED_ATTRIBUTES
            }
            return [getattr(value, "__bases__", None), members]
        used_globals = {
            name: value.__globals__[name]
            for name in _global_names(value.__code__)
            if name in value.__globals__
        }
        closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
        return [
            value.__code__,
            value.__defaults__,
            value.__kwdefaults__,
            closure_values,
            used_globals,
            vars(value),
        ]

    def _is_own(self, module: str, is_given: bool) -> bool:
        if _top_level_package(module) in PLATFORM_PACKAGES:
            return False
        path_parts = Path(
            getattr(sys.modules.get(module), "__file__", None) or ""
        ).parts
        if is_given or not {"site-packages", "dist-packages"}.intersection(path_parts):
            self._own_packages.add(_top_level_package(module))
        if _top_level_package(module) in self._own_packages:
            self._own_modules.add(module)
        return module in self._own_modules


def _top_level_package(module: str) -> str:
    return module.partition(".")[0]


def _module_name(value: Any) -> str:
    return (
        value.__name__
        if isinstance(value, ModuleType)
        else getattr(value, "__module__", None) or ""
    )


def _normalize_bytecode(code: CodeType) -> list[Any]:
    """Return the signature and instructions, with operands by value because a docstring shifts constant indices."""
    signature = (
        code.co_varnames,
        code.co_argcount,
        code.co_kwonlyargcount,
        code.co_exceptiontable,
    )
    return [
        signature,
        *[(instr.opname, instr.argval) for instr in dis.get_instructions(code)],
    ]


def _global_names(code: CodeType) -> Iterator[str]:
    yield from (
        instr.argval
        for instr in dis.get_instructions(code)
        if instr.opname in ("LOAD_GLOBAL", "LOAD_NAME")
    )
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _global_names(constant)


def _checksum(df: DataFrame) -> str:
    row_json = to_json(
        struct("*"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return str(
        df.select(
            F.sum(conv(sha2(row_json, 256).substr(1, 16), 16, 10).cast("decimal(28)"))
        ).first()[0]
    )


def _reduce_udf_or_cache(value: Any) -> tuple[Callable, tuple] | None:
    """Return a pickle reduce tuple for a UDF or cached function, or ``None`` for other values.

    Neither can be copied directly. A UDF is rebuilt from its underlying function, and a cache wrapper is dropped.
    """
    udf = vars(value).get("_unwrapped") if isinstance(value, FunctionType) else value
    if isinstance(udf, UserDefinedFunction):
        return _make_udf, (
            udf.func,
            udf.returnType.simpleString(),
            udf.evalType,
            udf.deterministic,
        )
    if hasattr(type(value), "cache_info"):
        return copy.copy, (value.__wrapped__,)
    return None


def _make_udf(
    function: Callable, return_type: str, eval_type: int, deterministic: bool
) -> Callable:
    return UserDefinedFunction(
        function, return_type, evalType=eval_type, deterministic=deterministic
    )


class _Pickler(cloudpickle.Pickler):
    """Pickler that replaces objects bound to a Spark session with persistent ids."""

    def __init__(self, file: io.BytesIO):
        super().__init__(file)
        self.tables: list[DataFrame] = []

    def persistent_id(self, value: Any) -> tuple | None:
        if isinstance(value, DataFrame):
            self.tables.append(value)
            return "table", len(self.tables) - 1
        if isinstance(value, Broadcast):
            return "broadcast", value.value
        return ("session", None) if isinstance(value, SparkSession) else None

    def reducer_override(self, value: Any) -> Any:
        if reduced := _reduce_udf_or_cache(value):
            return reduced
        reduced = super().reducer_override(value)
        if reduced is NotImplemented or len(reduced) < 3:
            return reduced
        constructor, args, state, *rest = reduced
        if isinstance(value, type):
            # Clear the tracking id so the class is unpickled as a copy, even in the process that holds the original.
            return constructor, (*args[:-2], None, args[-1]), state, *rest
        # Postponed annotations reference no globals in the bytecode, but Spark resolves them to infer the UDF type.
        for name, obj in value.__globals__.items():
            if (callable(obj) or isinstance(obj, ModuleType)) and _top_level_package(
                _module_name(obj)
            ) in _TYPE_HINT_PACKAGES:
                state[1]["__globals__"][name] = obj
        return reduced


def deserialize_callable(
    payload: bytes, spark: SparkSession, load_table: Callable[[int], DataFrame]
) -> Callable:
    """Load a callable serialized by ``CapturedCode.pack``. This runs stored code, so ``payload`` must be trusted."""
    loaders = {
        "table": load_table,
        "broadcast": spark.sparkContext.broadcast,
        "session": lambda _: spark,
    }

    class Unpickler(pickle.Unpickler):
        def persistent_load(self, reference: tuple) -> Any:
            return loaders[reference[0]](reference[1])

    return Unpickler(io.BytesIO(payload)).load()

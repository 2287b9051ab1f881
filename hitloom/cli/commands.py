"""Helpers for declaring CLI commands, and shared option definitions."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hitloom.functions.epochs import BATCH_SECONDS
from hitloom.operators.messages import WIRE_FORMATS

Option = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand with its name, handler and options."""

    name: str
    handler: Handler
    options: Sequence[Option]


def command(name: str, *options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a ``Command``. Its docstring is the help text."""
    return lambda handler: Command(name, handler, options)


def option(flag: str, help_text: str, **kwargs) -> Option:
    """Define an argparse option, which is required unless it has a default."""
    if kwargs.get("default"):
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, "required": "default" not in kwargs, **kwargs}


TOPIC_ADDRESS_HELP = "kafka://host:port/name, or a Parquet file or folder"
TOPIC = option("--topic", TOPIC_ADDRESS_HELP)
REQUESTS = option("--requests", "Parquet table of requests")
OUTPUT = option("--output", "folder to write to")
OUTPUT_OR_PRINT = option(
    "--output", "folder to write to; without it, print", default=None
)
SHOW = option("--show", "number of rows to print", type=int, default=20)
INTERVAL = option(
    "--interval", "seconds per batch or window", type=int, default=BATCH_SECONDS
)
WIRE_FORMAT_AVRO = option(
    "--wire-format", "encoding of the topic", choices=WIRE_FORMATS, default="avro"
)
WIRE_FORMAT_JSON = option(
    "--wire-format", "encoding of the topic", choices=WIRE_FORMATS, default="json"
)
CHECKPOINT = option("--checkpoint", "folder for the stream's progress and state")
TRIGGER_INTERVAL = option(
    "--every", "keep running, with a trigger every N seconds", type=int, default=None
)
MAX_PER_TRIGGER = option(
    "--per-trigger", "most messages (Kafka) or files per batch", type=int, default=None
)
QUARANTINE = option("--quarantine", "folder for what is invalid")

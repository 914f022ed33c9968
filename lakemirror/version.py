"""The version that is stamped on every table and root this library creates."""

__version__ = "0.1.0"

VERSION_LABEL = f"lakemirror {__version__}"

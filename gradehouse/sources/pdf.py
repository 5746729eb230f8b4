"""Page decoder for PDF files, backed by ``pypdf``."""

from __future__ import annotations

import importlib
import importlib.util
import io

from gradehouse.sources.pages import PageDecoder


class MissingPdfLibrary(ImportError):
    """Raised when no supported PDF library is installed."""


def get_pdf_decoder() -> PageDecoder:
    """Return a page decoder that uses the installed PDF library.

    Fails fast if none is installed, so a missing dependency never quarantines valid transcripts.
    """
    library = next(filter(importlib.util.find_spec, ("pypdf", "PyPDF2")), None)
    if library is None:
        raise MissingPdfLibrary("Install pypdf on every node to read PDF files.")

    def decode(content: bytes) -> list[str]:
        reader = importlib.import_module(library).PdfReader(io.BytesIO(content))
        return [page.extract_text() for page in reader.pages]

    return decode

"""Tests for decoding source files. All file contents are synthetic."""

import sys
import types

import pytest

from gradehouse.schema import FILES
from gradehouse.sources import pdf
from tests.support.builders import file, write_files

LISTING_COLUMNS = ("batch_id", "path", "size_bytes")


def test_get_pdf_decoder_raises_when_library_is_missing(monkeypatch):
    monkeypatch.setattr("importlib.util.find_spec", lambda name: None)

    with pytest.raises(pdf.MissingPdfLibrary, match="Install pypdf"):
        pdf.get_pdf_decoder()


def test_get_pdf_decoder_uses_installed_library(monkeypatch):
    # Stub pypdf with only the API the decoder uses.
    pypdf_stub = types.ModuleType("pypdf")
    pypdf_stub.__spec__ = object()
    pypdf_stub.PdfReader = lambda stream: types.SimpleNamespace(
        pages=[types.SimpleNamespace(extract_text=stream.read().decode)]
    )
    monkeypatch.setitem(sys.modules, "pypdf", pypdf_stub)

    assert pdf.get_pdf_decoder()(b"page") == ["page"]

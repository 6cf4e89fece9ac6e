"""Render titles and labels in a five-pixel-wide bitmap font."""

import string

import numpy as np

from skytally.drawing.colors import as_packed_pixels

FOREGROUND_COLOR = np.array([0, 0, 0, 255], np.uint8)

# Glyph order: digits, uppercase, lowercase, "+-.". One byte per column; bit 0 is the top pixel.
_CHARACTERS = string.digits + string.ascii_uppercase + string.ascii_lowercase + "+-."
_GLYPH_COLUMNS_HEX = """
    3e5149453e 00427f4000 4261514946 2141454b31 1814127f10 2745454539 3c4a494930 0171090503
    3649494936 064949291e
    7e1111117e 7f49494936 3e41414122 7f4141221c 7f49494941 7f09090901 3e4149497a 7f0808087f
    00417f4100 2040413f01 7f08142241 7f40404040 7f020c027f 7f0408107f 3e4141413e 7f09090906
    3e4151215e 7f09192946 4649494931 01017f0101 3f4040403f 1f2040201f 3f4038403f 6314081463
    0708700807 6151494543
    2054545478 7f48444438 3844444420 384444487f 3854545418 087e090102 18a4a4a47c 7f08040478
    00447d4000 4080847d00 7f10284400 00417f4000 7c04180478 7c08040478 3844444438 fc24242418
    18242424fc 7c08040408 4854545420 043f444020 3c4040207c 1c2040201c 3c4030403c 4428102844
    1ca0a0a07c 4464544c44
    08083e0808 0808080808 0060600000
"""
_GLYPHS = dict(
    zip(_CHARACTERS, map(bytes.fromhex, _GLYPH_COLUMNS_HEX.split()), strict=True)
)


def write(
    image: np.ndarray, text: str, x: int, y: int, anchor: float = 0.5, scale: int = 2
) -> None:
    """Draw text vertically centered on y. ``anchor`` is the fraction of its width left of x."""
    bitmap = b"\0".join(_GLYPHS.get(character, bytes(3)) for character in text)
    pixels = np.unpackbits(
        np.frombuffer(bitmap, np.uint8)[None], axis=0, bitorder="little"
    )
    rows, cols = pixels.repeat(scale, axis=0).repeat(scale, axis=1).nonzero()
    cols = cols + x - round(anchor * scale * len(bitmap))
    in_bounds = (cols >= 0) & (cols < image.shape[1])
    as_packed_pixels(image)[rows[in_bounds] + y - 7 * scale // 2, cols[in_bounds]] = (
        as_packed_pixels(FOREGROUND_COLOR)
    )

"""The color palette for heat maps."""

import numpy as np

NUM_COLORS = 256

# Every 16th of the 256 viridis colors, plus the last one, ordered from low to high.
VIRIDIS = (
    *(
        "440154",
        "48186a",
        "472d7b",
        "424086",
        "3b528b",
        "33638d",
        "2c728e",
        "26828e",
        "21918c",
    ),
    *("1fa088", "28ae80", "3fbc73", "5ec962", "84d44b", "addc30", "d8e219", "fde725"),
)


def build_palette() -> np.ndarray:
    """Build the lookup table from color index to RGBA value."""
    stop_colors = np.array([list(bytes.fromhex(color + "ff")) for color in VIRIDIS])
    stops = [*range(0, NUM_COLORS, 16), NUM_COLORS - 1]
    channels = [
        np.interp(np.arange(NUM_COLORS), stops, channel) for channel in stop_colors.T
    ]
    return np.column_stack(channels).round().astype(np.uint8)


def as_packed_pixels(pixels: np.ndarray) -> np.ndarray:
    """Return a view with one uint32 per RGBA pixel, which NumPy assigns several times faster."""
    return pixels.view(np.uint32)[..., 0]


def to_color_indexes(pixels: np.ndarray) -> np.ndarray:
    """Return each RGBA pixel's palette index, or -1 if its color is not in the palette."""
    colors, first_indexes = np.unique(
        build_palette().view(np.uint32), return_index=True
    )
    packed = np.ascontiguousarray(pixels).view(np.uint32)[..., 0]
    positions = np.searchsorted(colors, packed).clip(max=len(colors) - 1)
    return np.where(colors[positions] == packed, first_indexes[positions], -1)

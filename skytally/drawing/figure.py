"""Render a heat-map figure: markers on longitude and latitude axes, a title and a color bar."""

import math
from typing import NamedTuple

import numpy as np

from skytally.drawing.colors import NUM_COLORS, build_palette, as_packed_pixels
from skytally.drawing.lettering import FOREGROUND_COLOR, write

WIDTH, HEIGHT = 1000, 500
MARKER_RADIUS = 8.5

# Pixel bounds of the axes and the color bar, and the area available for marker centers.
LEFT, RIGHT, TOP, BOTTOM = 140, 830, 44, 436
BAR_LEFT, BAR_RIGHT = 848, 868
MIDDLE_X = (LEFT + RIGHT) // 2
MIDDLE_Y = (TOP + BOTTOM) // 2
ROOM_X = RIGHT - LEFT - 32
ROOM_Y = BOTTOM - TOP - 32


class View(NamedTuple):
    """A figure's title, value range, center point and scale in pixels per degree."""

    title: str
    lo: float
    hi: float
    mid_x: float
    mid_y: float
    scale: float


def draw(
    view: View, px: np.ndarray, py: np.ndarray, color_index: np.ndarray
) -> np.ndarray:
    """Render markers with distinct centers as an RGBA figure, drawing later markers on top."""
    image = np.full((HEIGHT, WIDTH, 4), 255, np.uint8)
    write(image, view.title, MIDDLE_X, TOP // 2)
    _draw_axes(image, view)
    _draw_color_bar(image, view)
    _draw_markers(image, px, py, color_index)
    return image


def _draw_markers(
    image: np.ndarray, px: np.ndarray, py: np.ndarray, color_index: np.ndarray
) -> None:
    """Draw circular markers in order, updating only each marker's bounding box."""
    pixels = as_packed_pixels(image)
    radius = int(MARKER_RADIUS)
    mask = (
        np.hypot(*np.ogrid[-radius : radius + 1, -radius : radius + 1]) <= MARKER_RADIUS
    )
    for x, y, color in zip(px, py, as_packed_pixels(build_palette())[color_index]):
        pixels[y - radius : y + radius + 1, x - radius : x + radius + 1][mask] = color


def _draw_axes(image: np.ndarray, view: View) -> None:
    _draw_border(image, LEFT, RIGHT)
    write(image, "Longitude", MIDDLE_X, HEIGHT - 18)
    write(np.rot90(image, -1), "Latitude", HEIGHT - MIDDLE_Y, 14)
    for offset, label in _compute_ticks(
        view.mid_x, view.scale, (RIGHT - LEFT) / 2, 120, limit=180
    ):
        image[BOTTOM : BOTTOM + 6, MIDDLE_X + offset] = FOREGROUND_COLOR
        write(image, label, MIDDLE_X + offset, BOTTOM + 18)
    for offset, label in _compute_ticks(
        view.mid_y, view.scale, (BOTTOM - TOP) / 2, 50, limit=90
    ):
        image[MIDDLE_Y - offset, LEFT - 5 : LEFT] = FOREGROUND_COLOR
        write(image, label, LEFT - 9, MIDDLE_Y - offset, anchor=1)


def _draw_color_bar(image: np.ndarray, view: View) -> None:
    color_indexes = np.linspace(NUM_COLORS - 1, 0, BOTTOM - TOP - 1).round().astype(int)
    bar = as_packed_pixels(image)[TOP + 1 : BOTTOM, BAR_LEFT:BAR_RIGHT]
    bar[:] = as_packed_pixels(build_palette())[color_indexes, None]
    _draw_border(image, BAR_LEFT, BAR_RIGHT)
    for frac in np.linspace(0, 1, 5):
        y = round(BOTTOM - frac * (BOTTOM - TOP))
        image[y, BAR_RIGHT : BAR_RIGHT + 6] = FOREGROUND_COLOR
        write(
            image,
            f"{(1 - frac) * view.lo + frac * view.hi:.4g}",
            BAR_RIGHT + 10,
            y,
            anchor=0,
        )


def _draw_border(image: np.ndarray, left: int, right: int) -> None:
    image[[TOP, BOTTOM], left : right + 1] = FOREGROUND_COLOR
    image[TOP:BOTTOM, [left, right]] = FOREGROUND_COLOR


def _compute_ticks(
    center: float, scale: float, half_length: float, spacing: int, limit: float
) -> list[tuple[int, str]]:
    """Return (pixel offset from center, label) for round values at least ``spacing`` px apart."""
    unit = 10 ** math.floor(math.log10(spacing / scale))
    step = next(
        unit * factor
        for factor in (1, 2, 5, 10)
        if unit * factor * scale >= spacing - 1
    )
    low = max(center - half_length / scale, -limit)
    high = min(center + half_length / scale, limit)
    values = [
        step * n for n in range(math.ceil(low / step), math.floor(high / step) + 1)
    ]
    return [(round((value - center) * scale), f"{value:.7g}") for value in values]

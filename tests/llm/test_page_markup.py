"""Text blocks of pages with markup as it stands on the web."""

from __future__ import annotations

import pytest

from souk.llm.main_text import blocks


@pytest.mark.parametrize("markup", [
    '<svg class="icon" viewBox="0 0 9 9"/>',
    "<svg/>",
    "<svg width=9><path d='M0'/><text>drawn</text></svg>",
    "<button-group></button-group>",
    "<select-box kind=a></select-box>",
    "<button title='a > b'>Press</button>",
    '<i class="a""></i>',
    "<i title=it's></i>",
    '<i "></i>',
    '<a title="1 > 0" href=x></a>',
    "<script>if (a < b) document.write('<p>no')</script>",
])
def test_text_around_markup_stays(markup):
    page = f'<div class="text"><p>First {markup} part.</p><p>Second "quoted" part, it\'s long.</p></div><button>Send</button><p>Last.</p>'
    assert " ".join(text for _, text, _ in blocks(page)) == 'First part. Second "quoted" part, it\'s long. Last.'


def test_names_are_read_beside_a_stray_quote():
    assert blocks('<div class="main""><p>Text')[0][0] == ("div", ".main", "p")

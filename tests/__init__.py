"""Tests for the kitline library."""

import pytest

pytest.register_assert_rewrite("tests.support")

"""Individual warehouse build steps, run in isolation to trace where a value comes from."""

"""Jobs for publishing, ingesting, recovering and inspecting the message feeds."""

"""Assign contacts to rep slots so that no contact is called twice and no rep is double-booked.

The greedy algorithm sorts candidates by score descending, then ``visit_id`` and ``slot_no``, and accepts
each one whose contact and rep slot are still unassigned. Although it is defined sequentially,
``additive``, ``greedy`` and ``dense`` each compute exactly the same result in a few parallel passes.
"""

"""The three reconciliation reports: payments, deliveries and receipts."""

from tillbook.reports.requests import DeliveryRequest, PaymentRequest, ReceiptRequest

__all__ = [
    "DeliveryRequest",
    "PaymentRequest",
    "ReceiptRequest",
]

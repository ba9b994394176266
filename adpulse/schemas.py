"""Column layouts, value domains and limits of the raw inputs and the tables."""

from pyspark.sql import types as T

# Table names of the raw inputs.
RAW_TABLES = ("ad_events", "campaigns", "users", "event_feed")

# Positional field names of a delivered impression line, in file order (20 fields).
FEED_FIELDS = (
    "event_id", "advertiser_name", "campaign_name", "campaign_start_date",
    "campaign_end_date", "targeting_criteria1", "targeting_criteria2",
    "targeting_criteria3", "ad_slot_size", "user_id", "device", "location",
    "event_time", "bid_amount", "ad_cost", "was_clicked", "click_time",
    "ad_revenue", "budget", "remaining_budget",
)

# The 18-name header line of a delivered impression file.
FEED_HEADER = (
    "EventID,AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,"
    "TargetingCriteria,AdSlotSize,UserID,Device,Location,Timestamp,BidAmount,"
    "AdCost,WasClicked,ClickTimestamp,AdRevenue,Budget,RemainingBudget"
)

# Allowed spellings of the enumerated columns.
DEVICES = ("Mobile", "Desktop", "Tablet")
GENDERS = ("Male", "Female", "Non-Binary")

# Column length limits of the relational tables (characters).
MAX_ADVERTISER_NAME = 100
MAX_CAMPAIGN_NAME = 200
MAX_SLOT_SIZE = 20
MAX_LOCATION = 50
MAX_EVENT_ID = 36
MAX_INTEREST = 50

# Money limits: campaign figures are decimal(12,2), impression figures decimal(8,2).
CAMPAIGN_MONEY_LIMIT = 10 ** 10
EVENT_MONEY_LIMIT = 10 ** 6

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

CAMPAIGN_MONEY = T.DecimalType(12, 2)
EVENT_MONEY = T.DecimalType(8, 2)
TOTAL_MONEY = T.DecimalType(18, 2)

CLICK_STRUCT = T.StructType([T.StructField("click_timestamp", T.TimestampNTZType())])

# Six relational tables, in load order.
WAREHOUSE_TABLES = ("advertisers", "campaigns", "users", "user_interests", "ad_events", "clicks")

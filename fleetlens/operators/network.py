"""Network audits: NAT egress settings and cost, address ranges, default
routes and peering groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.cidr import cidr_range
from fleetlens.functions.pricing import NAT_MONTHLY_PRICES
from fleetlens.session import ensure_checkpoint_dir

# Defaults of the NAT flags when a network leaves them unset.
NAT_DEFAULTS = {
    "enable_nat_instance": True,
    "enable_nat_gateway": False,
    "enable_nat_instance_eip": True,
    "enable_private_route_table": True,
    "create_nat_key_pair": False,
    "enable_nat_ssh": False,
}


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(NAT_DEFAULTS[name]))


def nat_mode() -> Column:
    return (F.when(_flag("enable_nat_instance"), "instance")
            .when(_flag("enable_nat_gateway"), "gateway").otherwise("none"))


def resolve_egress(networks: DataFrame) -> DataFrame:
    """NAT mode, shared address, default route, key pair and SSH rule."""
    n = networks.withColumn("nat_mode", nat_mode())
    mode = F.col("nat_mode")
    key = (F.when((mode == "instance") & _flag("create_nat_key_pair"),
                  F.concat(F.col("name"), F.lit("-nat-key")))
           .otherwise(F.when(F.col("nat_key_pair_name") != "", F.col("nat_key_pair_name"))))
    return n.select(
        "network_id", "account_id", "nat_mode",
        ((mode == "gateway") | ((mode == "instance") & _flag("enable_nat_instance_eip")))
        .alias("shared_eip"),
        ((mode != "none") & _flag("enable_private_route_table")).alias("nat_route"),
        key.alias("key_name"),
        ((mode == "instance") & _flag("enable_nat_ssh") & F.col("nat_sg_id").isNotNull())
        .alias("ssh_rule"))


def egress_cost(networks: DataFrame) -> DataFrame:
    """Monthly NAT cost per (account_id, nat_mode) and per account, with the
    saving if every gateway were an instance."""
    price = None
    for mode, p in NAT_MONTHLY_PRICES.items():
        price = (F.when(F.col("nat_mode") == mode, F.lit(p)) if price is None
                 else price.when(F.col("nat_mode") == mode, F.lit(p)))
    saving = NAT_MONTHLY_PRICES["gateway"] - NAT_MONTHLY_PRICES["instance"]
    n = networks.select("account_id", nat_mode().alias("nat_mode")).withColumn("price", price)
    g = n.groupingSets([["account_id", "nat_mode"], ["account_id"]], "account_id", "nat_mode").agg(
        F.count(F.lit(1)).alias("networks"), F.sum("price").alias("monthly_cost"),
        (F.count_if(F.col("nat_mode") == "gateway") * F.lit(saving)).alias("saving_if_instance"))
    return g.select("account_id", "nat_mode", "networks", "monthly_cost", "saving_if_instance")


def overlapping_subnets(subnets: DataFrame) -> DataFrame:
    """Pairs (``a_id`` < ``b_id``) of subnets of one network whose ranges share an address.

    Address blocks are nested: two overlap only if one holds the other. Each subnet therefore
    lists the blocks that could hold it, at most 33 whatever its size, and meets the subnets
    that are exactly one of them. No range is compared that doesn't overlap.
    """
    size = F.length(F.bin(F.col("hi") - F.col("lo") + 1)) - 1  # a block has 2 ** size addresses
    s = subnets.select("network_id", "subnet_id", "lo", size.alias("size"))
    holders = s.select("network_id", F.col("subnet_id").alias("inner_id"), F.col("size").alias("inner_size"),
                       F.col("lo").alias("inner_lo"), F.explode(F.sequence("size", F.lit(32))).alias("size"))
    holders = holders.withColumn("lo", F.col("inner_lo") - F.expr("inner_lo % shiftleft(1L, size)"))
    pairs = holders.join(s, ["network_id", "size", "lo"]).filter(
        (F.col("inner_id") != F.col("subnet_id"))
        # equal blocks hold each other, and are listed once
        & ((F.col("inner_size") < F.col("size")) | (F.col("inner_id") < F.col("subnet_id"))))
    return pairs.select("network_id", F.least("inner_id", "subnet_id").alias("a_id"),
                        F.greatest("inner_id", "subnet_id").alias("b_id"))


def audit_cidrs(networks: DataFrame) -> DataFrame:
    """Malformed ranges, subnets outside their network, overlapping subnets
    and overlapping peered networks (pairs with a_id < b_id)."""
    net = networks.select("network_id", "vpc_cidr", cidr_range(F.col("vpc_cidr")).alias("vr"),
                          "subnets", "peerings")
    sub = net.select("network_id", "vr", F.explode("subnets").alias("s")).select(
        "network_id", "vr", F.col("s.subnet_id").alias("subnet_id"),
        F.col("s.cidr").alias("cidr"), cidr_range(F.col("s.cidr")).alias("sr"))
    null_l = F.lit(None).cast("bigint")
    bad_net = net.filter(F.col("vr").isNull()).select(
        F.lit("malformed").alias("finding"), "network_id", null_l.alias("a_id"), null_l.alias("b_id"))
    bad_sub = sub.filter(F.col("sr").isNull()).select(
        F.lit("malformed").alias("finding"), "network_id", F.col("subnet_id").alias("a_id"),
        null_l.alias("b_id"))
    outside = sub.filter(F.col("sr").isNotNull() & F.col("vr").isNotNull()
                         & ((F.col("sr.lo") < F.col("vr.lo")) | (F.col("sr.hi") > F.col("vr.hi"))))
    outside = outside.select(F.lit("outside_network").alias("finding"), "network_id",
                             F.col("subnet_id").alias("a_id"), null_l.alias("b_id"))
    overlap = overlapping_subnets(sub.filter(F.col("sr").isNotNull()).select(
        "network_id", "subnet_id", F.col("sr.lo").alias("lo"), F.col("sr.hi").alias("hi")))
    overlap = overlap.select(F.lit("overlap").alias("finding"), "network_id", "a_id", "b_id")
    edges = net.select(F.col("network_id").alias("x"), F.explode("peerings.peer_network_id").alias("y"))
    edges = edges.filter(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("a_id"), F.greatest("x", "y").alias("b_id")).distinct()
    ranges = net.filter(F.col("vr").isNotNull()).select("network_id", "vr")
    ra = ranges.select(F.col("network_id").alias("a_id"), F.col("vr").alias("ra"))
    rb = ranges.select(F.col("network_id").alias("b_id"), F.col("vr").alias("rb"))
    peer = (edges.join(ra, "a_id").join(rb, "b_id")
            .filter((F.col("ra.lo") <= F.col("rb.hi")) & (F.col("rb.lo") <= F.col("ra.hi")))
            .select(F.lit("peer_overlap").alias("finding"), F.col("a_id").alias("network_id"),
                    "a_id", "b_id"))
    return (bad_net.unionByName(bad_sub).unionByName(outside).unionByName(overlap)
            .unionByName(peer).distinct())


def audit_routes(networks: DataFrame) -> DataFrame:
    """Expected default routes against observed ones: missing, wrong_target,
    or conflict when NAT and peering both claim a route table."""
    e = resolve_egress(networks).select("network_id", "nat_mode", "nat_route")
    n = networks.select("network_id", "route_tables", "peerings", "routes").join(e, "network_id")
    nat = (n.filter(F.col("nat_route")).select(
        "network_id", F.concat(F.lit("nat_"), F.col("nat_mode")).alias("kind"),
        F.explode("route_tables").alias("rt"))
        .filter(F.col("rt.tier") == "private")
        .select("network_id", F.col("rt.route_table_id").alias("route_table_id"), "kind"))
    peer = (n.select("network_id", F.explode("peerings").alias("p"))
            .filter(F.coalesce(F.col("p.route_internet_via_peering"), F.lit(False)))
            .select("network_id", F.explode("p.this_rts_ids").alias("route_table_id"),
                    F.lit("peering").alias("kind")))
    expected = (nat.unionByName(peer).groupBy("network_id", "route_table_id")
                .agg(F.array_sort(F.collect_set("kind")).alias("kinds")))
    observed = (n.select("network_id", F.explode("routes").alias("r"))
                .filter(F.col("r.destination_cidr") == "0.0.0.0/0")
                .groupBy("network_id", F.col("r.route_table_id").alias("route_table_id"))
                .agg(F.array_sort(F.collect_set("r.target_kind")).alias("seen")))
    j = expected.join(observed, ["network_id", "route_table_id"], "left")
    one = F.col("kinds")[0]
    finding = (F.when(F.size("kinds") > 1, "conflict")
               .when(F.col("seen").isNull(), "missing")
               .when(~F.array_contains("seen", one), "wrong_target"))
    out = j.select("network_id", "route_table_id", finding.alias("finding"),
                   F.array_join("kinds", ",").alias("expected_kind"),
                   F.when(F.col("seen").isNotNull(), F.array_join("seen", ",")).alias("observed_kind"))
    return out.filter(F.col("finding").isNotNull())


def peering_groups(networks: DataFrame) -> DataFrame:
    """Connected groups of peered networks by label propagation with pointer
    jumping: every network takes the smallest label among itself and its
    neighbours, then the label of its label, until no label changes. The
    jump halves label chains, so long chains of peerings converge in about
    log rounds rather than one round per hop. Each round is checkpointed to
    the session's checkpoint folder, so lineage stays short and a lost
    executor only repeats one round."""
    ensure_checkpoint_dir(networks.sparkSession)
    ids = networks.select("network_id").distinct()
    raw = networks.select(F.col("network_id").alias("x"),
                          F.explode("peerings.peer_network_id").alias("y"))
    known = ids.withColumnRenamed("network_id", "y")
    directed = raw.filter(F.col("x") != F.col("y")).join(known, "y")
    edges = (directed.select("x", "y").unionByName(directed.select(
        F.col("y").alias("x"), F.col("x").alias("y"))).distinct()).checkpoint()
    labels = ids.select(F.col("network_id").alias("x"), F.col("network_id").alias("label"))
    labels = labels.checkpoint()
    while True:
        offers = (edges.join(labels.withColumnRenamed("x", "y"), "y")
                  .groupBy("x").agg(F.min("label").alias("offer")))
        step = labels.join(offers, "x", "left").select(
            "x", F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        hop = step.select(F.col("x").alias("label"), F.col("label").alias("label_of_label"))
        nxt = (step.join(hop, "label", "left")
               .select("x", "old", F.least("label", F.coalesce("label_of_label", "label"))
                       .alias("label"))
               .withColumn("changed", F.col("label") < F.col("old"))).checkpoint()
        labels = nxt.select("x", "label")
        if nxt.filter(F.col("changed")).limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("x").alias("network_id"),
                                              F.col("label").alias("group_id"), "group_size")
